"""MLlib models trained on the gold tables. Only model parameters (a few per feature) are collected to the driver."""
