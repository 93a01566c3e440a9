-- The directors and actors of each film, each person once.
-- uses: film_credits
SELECT DISTINCT kaggle_id, person FROM film_credits WHERE credit_role IN ('director', 'starring')
