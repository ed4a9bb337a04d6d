"""Column-level building blocks: text decoding, JSON fields, sort codes,
integer tokens, UTC time arithmetic, URL-encoded forms and Avro datums."""
