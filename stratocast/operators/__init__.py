"""DataFrame -> DataFrame operators. None creates a session, triggers an action or
collects rows; each returns a lazy plan for Catalyst to optimise."""
