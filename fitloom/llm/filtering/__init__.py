"""Line-level and document-level filters for training data."""
