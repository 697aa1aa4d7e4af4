"""Writers for the usage table, package documents, graph exports and streaming results."""
