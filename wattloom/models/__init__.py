"""Models trained on the stored telemetry. Training and scoring both run on Spark."""
