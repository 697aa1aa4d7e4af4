"""Column expressions for names, dates, file names, JSON, base64 and version ranges."""
