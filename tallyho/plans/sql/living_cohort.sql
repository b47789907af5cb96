SELECT * FROM dog_register WHERE age_yrs IS NOT NULL AND age_yrs <= 18.3 AND status = 'Alive'
