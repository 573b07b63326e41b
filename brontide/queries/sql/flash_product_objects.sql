SELECT *
FROM granule_objects
JOIN standard_names USING (file_name)
WHERE product = 'OFD-L2-FLSH'
