"""Reading the raw export and writing tables: full replacement, keyed upserts and the build audit log."""
