"""Data quality catalog: registered test suites, test cases and their result history."""
