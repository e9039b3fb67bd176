"""Models trained on sales and loyalty history."""
