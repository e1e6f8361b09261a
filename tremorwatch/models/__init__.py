"""Models trained on the sensor network's data. Feature extraction and training run on Spark."""
