"""Multinomial Naive Bayes with add-one smoothing, for documents with any number of labels.

Documents have the columns ``labels`` (an array) and ``text``. Labels are not deduplicated, so a
label listed twice counts twice.
"""
