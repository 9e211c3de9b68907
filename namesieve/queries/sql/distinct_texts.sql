-- uses: name_dictionary
SELECT DISTINCT norm_name AS content FROM name_dictionary WHERE norm_name IS NOT NULL
