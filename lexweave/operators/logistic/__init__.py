"""One-vs-rest logistic regression on hashed binary word features, with L2 weight decay.

``training`` and ``model`` are the public API. ``epochs`` joins the weights to the corpus and
aggregates the weight updates, and ``bundles`` holds the numerical code that runs inside a task.
"""
