"""Models of tasks, stages, executors and failure messages, trained on telemetry."""
