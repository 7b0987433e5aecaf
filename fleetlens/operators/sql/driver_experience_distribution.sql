-- Drivers per years of experience.
SELECT experience_yrs, count(*) AS drivers FROM couriers WHERE experience_yrs IS NOT NULL GROUP BY experience_yrs
