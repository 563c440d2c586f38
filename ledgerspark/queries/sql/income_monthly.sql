SELECT * FROM monthly_income
