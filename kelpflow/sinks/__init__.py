"""Sinks: console, JDBC tables, search-index bulk requests, key-value hashes and topics."""
