"""Spark MLlib models trained on the reports.

Features are aggregated in Spark and the models are linear, so model size and the number of training passes
do not grow with the data. Each function trains a model and returns its predictions.
"""
