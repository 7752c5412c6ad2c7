"""Column expressions shared by the plans: cleaning, money, averages, bands."""
