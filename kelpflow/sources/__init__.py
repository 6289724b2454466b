"""Sources: stored tables, broker logs (stored or live), JDBC tables and sockets."""
