"""DataFrame transformations that derive daily usage from manifest snapshots."""
