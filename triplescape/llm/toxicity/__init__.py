"""Toxicity scoring with weak supervision.

`voters` produces noisy labels, `label_model` weights and combines them, and `classifier` trains on the result.
"""
