"""MLlib models: random forests for actions, landing and miss predictors, and gameplay clustering."""
