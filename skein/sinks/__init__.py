"""Publishing results: overwriting file writers, catalog tables, JDBC and keyed search-index upserts."""
