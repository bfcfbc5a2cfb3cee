"""DataFrame -> DataFrame operators: ratings, messages, similarity, recommendation, evaluation, training."""
