"""End-to-end jobs: one table's profile, incremental runs with stored state, and whole lakes."""
