"""Models of symbol behaviour, trained with Spark ML on clean bars."""
