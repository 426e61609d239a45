"""Spark ML risk classifier: scaling, class weights, decision tree, scoring and inspection."""
