"""Models trained on the fact table: prediction, imputation, clustering and record linkage."""
