"""Rating models: training, tuning, saving, evaluating and explaining Spark ML tree ensembles."""
