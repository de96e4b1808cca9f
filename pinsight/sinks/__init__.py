"""Writers: idempotent micro-batch tables, relational tables, console preview, topic publishing."""
