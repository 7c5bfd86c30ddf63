"""The jobs: fraud scoring, customer lookups, workforce reporting and cleaning."""
