SELECT * FROM ranked_categories
