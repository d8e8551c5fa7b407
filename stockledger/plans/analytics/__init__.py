"""Jobs that analyse stock, sales and costs."""
