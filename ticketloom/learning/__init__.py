"""Models that impute missing values and cluster engineers, evaluated on held-out tickets."""
