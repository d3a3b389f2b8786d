"""Starter models for teams that have no labelled pages, findings or URLs of their own yet.

The models are trained on synthetic data from seeded generators, so they are reproducible across
runs. To train on real data, pass a DataFrame of labelled examples to the model's `fit` method.
"""
