"""Machine learning jobs: forecasting, risk, segmentation, basket analysis and recommendations."""
