"""Training pipelines that produce a checkpoint, predictions and a metrics file from an input table."""
