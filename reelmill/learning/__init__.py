"""Machine learning models trained on all genres, terms and movies in the catalogue."""
