"""Column functions: text preparation, labels, years and Porter2 stemming."""
