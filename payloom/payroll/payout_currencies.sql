-- The currency in which each country's employees are paid out.
SELECT * FROM (
    VALUES ('NG', 'NGN'), ('US', 'USD'), ('GB', 'GBP'), ('CA', 'CAD'), ('DE', 'EUR'),
           ('FR', 'EUR'), ('IN', 'INR'), ('BR', 'BRL'), ('ZA', 'ZAR'), ('AU', 'AUD')
) AS listed (country_code, payout_currency)
