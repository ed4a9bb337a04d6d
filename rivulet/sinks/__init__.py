"""Writers for topics, files and queryable tables, batch and streaming."""
