"""Training, validation, persistence and scoring of delay classifiers."""
