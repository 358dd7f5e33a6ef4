"""Machine learning models for prediction, segmentation, recommendation and topic modelling."""
