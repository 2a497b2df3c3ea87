"""Jobs of the lake: zone transforms, lake runs and analysis reports."""
