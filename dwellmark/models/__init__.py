"""Price models: fitting, cross-validation, tuning, storage and prediction."""
