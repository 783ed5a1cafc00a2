-- uses: user_engagement_features, user_content_features, user_platform_features
SELECT *
FROM user_engagement_features
JOIN user_content_features USING (user_id)
JOIN user_platform_features USING (user_id)
