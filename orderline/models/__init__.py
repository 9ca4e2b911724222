"""Statistical models of lateness, fraud, discounts, customers and sales over the star schema."""
