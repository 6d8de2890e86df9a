"""Models that impute missing labels, cluster similar roofs and detect outliers."""
