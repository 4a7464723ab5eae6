"""Models trained on historical shop data: risk, forecasting, segmentation, offers and budgets."""
