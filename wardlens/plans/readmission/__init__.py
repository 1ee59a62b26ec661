"""30-day readmission: label, features, candidate models, evaluation and risk scoring."""
