SELECT * FROM staged_installments
