"""Model features, tree-ensemble rating models, tuning and scoring."""
