"""Composable DataFrame operators: cleaning, schema checks, features, profiling,
splitting, encoding, metrics, models and imputation."""
