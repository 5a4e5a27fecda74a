"""Key phrase extraction using phraseness and informativeness (Tomokiyo and Hurst, 2003)."""
