"""Models trained on incident data: the resolution-time random forest and the risk profiles."""
