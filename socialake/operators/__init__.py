"""DataFrame -> DataFrame operators: cleaning, sessions, gold tables, reports, entities, graph and more."""
