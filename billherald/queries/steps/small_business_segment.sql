-- uses: numbered_organizations
SELECT DISTINCT fan FROM numbered_organizations WHERE small_business
