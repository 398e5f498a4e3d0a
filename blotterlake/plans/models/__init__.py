"""Classification, forecasting and clustering models trained on the silver layer."""
