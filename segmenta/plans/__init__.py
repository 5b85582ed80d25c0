"""End-to-end segmentations: prepare, choose k, fit, label, profile and save."""
