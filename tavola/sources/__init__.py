"""Raw table schemas, readers and table writers."""
