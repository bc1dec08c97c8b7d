"""Customer feature engineering, k-means segmentation and mapping of clusters to business personas."""
