"""Modeling jobs: forecasting, estimation, risk scoring, clustering and recommendations.

All models are fitted with Spark aggregations or Spark ML. Only a few model parameters are collected to the driver.
"""
