SELECT id, provider, if(starts_with(provider, 'OrgDummy'), '<NONE>', provider) AS organization FROM completed_imports
