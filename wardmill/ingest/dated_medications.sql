-- Orders with the year in which each took effect.
SELECT *, year(if(start_date < order_inst, start_date, order_inst)) AS year FROM medications
