"""What every job needs from its cluster: a session, shared folders and concurrent actions."""
