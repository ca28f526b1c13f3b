-- uses: keyword_counts, non_free_keyword_counts
SELECT * FROM keyword_counts LEFT JOIN non_free_keyword_counts USING (day, organization_id)
