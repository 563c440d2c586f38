SELECT * FROM aging_by_side
