-- uses: edited_dictionary
SELECT DISTINCT norm_name AS content FROM edited_dictionary WHERE norm_name IS NOT NULL
